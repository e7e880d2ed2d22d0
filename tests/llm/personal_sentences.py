"""Handwritten sentences with personal data annotated in braces. All data is fictional.

``TUNING_SENTENCES`` was used during feature selection; ``HELD_OUT_SENTENCES`` was not.
"""

TUNING_SENTENCES = """
We were seen by Dr {Anna Berg} at the clinic.
Mr {Smith} has not paid the rent for two months.
Contact {John Smith} if the heating fails again.
Call {555-123-4567} to book a viewing.
Telephone: {555-123-4567}
Dear Sir, I am writing about the broken lift.
The product name is Widget Pro and it ships in May.
Hi {Tomasz}, could you look at the attached report?
My name is {Oluwaseun Adeyemi} and I moved in last week.
"We expect prices to fall," said {Ngozi Okafor}, an analyst in Lagos.
Please forward the contract to {Rebecca Thornton} before Friday.
You can reach me on {07700 900123} after six.
The invoice number is 4471-2290 and the total is 1,250.00 euros.
Our office in New York is closed on Thanksgiving Day.
{Margaret O'Neill} lives on the third floor.
The report was written by {K. Yamamoto} in 2019.
Kind regards, {Siobhan Gallagher}
I spoke to {Devraj} this morning about the leak.
Acme Holdings Ltd announced its results on Tuesday.
Sehr geehrte Frau {Hoffmeister}, vielen Dank für Ihre Nachricht.
Sie erreichen uns unter {030 1234567}.
Je m'appelle {Thibault Marchand} et j'habite à Lyon.
Mi teléfono es {612 345 678}.
Take the train from Victoria Station to Gatwick Airport.
Patient: {Harold Finch}, admitted 2024-03-12.
Upgrade to Windows Server 2022 before version 10.4.1 expires.
Her mobile number is {(415) 555-0132}.
Thanks, {Ines}. That helps a lot.
Please contact Customer Support for a refund.
{Peter Lindqvist}'s car was parked outside.
The Golden Gate Bridge opened in 1937.
Yesterday {Emily Carter} and {Daniel Okoye} signed the lease.
Call us between 09:00 and 17:30.
She studied at George Washington University.
Fax {020 7946 0958}, attn {Beatrix Holloway}.
Dear Hiring Manager, please find my application attached.
Mrs {Abernathy} reported a burst pipe in the basement.
The keys are with our neighbour {Gustavo Peralta}.
For bookings, phone {0161 496 0754} during office hours.
Hello {Mirela}, your parcel has been dispatched.
Prof. {Henrike Vossberg} will give the opening lecture.
I have copied {Michael Brandt} on this message.
The meeting was chaired by {Folasade Bello}.
Text {555-0147} when you arrive at the gate.
{Laura Whitfield} will be out of the office until Monday.
According to {Ravi Menon}, the roof needs replacing.
Ask {Bettina} whether the room is free.
His daughter {Noemi} starts school in August.
Cell: {212.555.0198}
The cheque should be made payable to {Arthur Pemberton}.
We interviewed {Chidi Eze} for the caretaker position.
{Susan} left her umbrella in the lobby.
If there is no answer, try my landline, {01632 960481}.
Sincerely, {Douglas R. Whitcombe}
The award went to {Zanele Dlamini} for her work on housing.
"It was terrifying," {Marek Kowalski} told reporters.
Tenant name: {Yusuf Demir}
The plumber, {Steve Hutchinson}, can come on Thursday.
Dial {1-800-555-0175} for assistance.
Ms {Tran} and Mr {Delacroix} have both agreed to the terms.
Bitte wenden Sie sich an Herrn {Brinkmann}.
Mein Name ist {Annika Reuter}.
Tel. {089 7654321}
Veuillez appeler le {01 99 00 12 34} avant midi.
Madame {Lefèvre} a signé le bail.
La señora {Carmen Ibarra} vive en Sevilla.
Me llamo {Joaquín Robles}.
From: {Jennifer Walsh}
The flat was sold to {Robert Ashby} in 2021.
Leave a message for {Hannah} on {555-201-7788}.
Photo by {Lior Avraham}.
Good morning {Keisha}, the boiler has been fixed.
The Northern Line is suspended between Euston and Camden Town.
Order 5518-20347 was shipped on 12 March.
Dear Colleagues, the canteen will close early today.
Microsoft Excel cannot open the file.
The company is called Bright Horizon and is based in Leeds.
Population grew from 1,204,500 to 1,377,900 in ten years.
See chapter 12, page 348, for the proof.
We stayed at the Grand Palace Hotel near Lake Geneva.
The serial number is 884-220-1937.
Licensed under the Apache License, Version 2.0.
Hello World is the first program most people write.
The Treasury said inflation had peaked.
Die Rechnung wurde am Montag an die Verwaltung geschickt.
Flight 2281 departs from Terminal 4 at 18:45.
"""

HELD_OUT_SENTENCES = """
Our accountant, {Perpetua Nwosu}, will send the figures tonight.
Could you ring the surgery on {0113 496 0321}?
Miss {Fairweather} teaches the youngest class.
Dear {Radoslav}, thank you for your patience.
{Kevin Doyle} scored twice in the second half.
The minutes were approved by {Ingeborg Haugen}.
My cell is {555-867-0142} if anything comes up.
I'm {Tendai}, and I will be handling your claim.
The lease is in the name of {Catherine Oyelaran}.
"Nobody told us," says {Bronwyn Pugh}, who has lived there since 1988.
Please remind {Gareth} to bring the spare key.
Mobile {07700 900456}, evenings only.
Officer {Dunleavy} took a statement at the scene.
Both {Paul} and {Fiona} were away that weekend.
The flat belongs to {Ottoline Marsh}.
Her husband, {Kwame}, is a bus driver.
WhatsApp me at {555 014 2290}.
An appointment with Dr. {Sunita Rao} has been booked for Friday.
{Thomas Eriksen} took over as treasurer last spring.
Best wishes, {Philippa}
The parcel was handed to a Mr {Okonkwo} at number 14.
Witness: {Leopold Strand}
We are sad to report that {Winifred Ashworth} died on Sunday.
Our helpline, {0808 157 0192}, is open around the clock.
The draft came back from {Michelle Tan} with two comments.
{Anselm Brockway} could not attend.
Bitte rufen Sie uns unter {0221 4710355} an.
Unser Kunde {Stefan Lindner} hat gekündigt.
Monsieur {Garnier} est absent cette semaine.
Téléphone : {04 65 71 23 45}
Hola {Rocío}, te envío el contrato.
El señor {Quintana} firmó ayer.
Send the reminder to {Barbara Nagel} and copy in {Simon}.
The candidate, {Mehmet Arslan}, has ten years of experience.
You can text {Olivia} on {555-0163}.
The Annual General Meeting will be held at Kings Hall.
Ticket 7730012 has been closed.
Dear Resident, the water will be off on Wednesday.
Google Chrome and Mozilla Firefox are both supported.
The survey covered 2,400 homes in Greater Manchester.
Our new brand name is Nordic Light.
Reference number: 2024-118-554
The bus stops outside Saint Mary Hospital.
Reuters reported the merger on 3 June 2023.
Call the Housing Office if the alarm sounds.
Hi Team, the release is ready.
The Rolling Stones played in Hyde Park.
Der Vertrag endet am Jahresende.
Pay 1,450.00 into the account by 2025-10-01.
Thank God the roof held.
"""
